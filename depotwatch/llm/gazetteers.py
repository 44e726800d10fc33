"""Lowercase gazetteers for the PII labelers: English, followed by German, French and Spanish."""

# Common given names.
GIVEN_NAMES = """
    james john robert michael william david richard joseph thomas charles daniel mark paul peter george
    mary patricia jennifer linda elizabeth barbara susan jessica sarah karen emily emma olivia alice jane
    hans klaus jürgen stefan andreas wolfgang lukas anna ursula monika petra sabine julia
    jean pierre michel philippe louis nicolas françois marie nathalie isabelle sophie camille claire
    josé antonio manuel francisco juan carlos javier miguel maría maria carmen ana laura lucía isabel
""".split()

# Common family names.
FAMILY_NAMES = """
    smith johnson williams brown jones miller davis wilson anderson taylor moore jackson white harris clark lee doe
    müller schmidt schneider fischer weber meyer wagner becker schulz hoffmann koch richter
    martin bernard dubois durand petit leroy moreau lefebvre laurent dupont fournier girard
    garcía garcia rodríguez rodriguez gonzález gonzalez fernández lópez lopez martínez sánchez pérez gómez
""".split()

# Words that directly precede a person's name.
TITLES = """
    mr mrs ms miss mx dr prof sir dear hello hi contact sincerely regards signed patient name named
    herr herrn frau liebe lieber
    monsieur madame mme mlle cher chère nom
    sr sra señor señora don doña nombre
""".split()

# The subset of TITLES after which even a single capitalised word counts as a name.
HONORIFICS = "mr mrs ms mx dr prof herr herrn frau monsieur madame mme mlle sr sra señor señora".split()

# Words indicating that a capitalised phrase names an object, location or organisation.
NAME_STOP_WORDS = """
    the of and for in on to this that license public general university company inc ltd street road avenue city
    new united states north south east west bank group foundation institute
    der die das und gmbh universität le les et société université el los las y universidad
""".split()

# Major personal email providers.
MAIL_PROVIDERS = "gmail googlemail yahoo hotmail outlook icloud aol proton protonmail gmx orange laposte".split()

# Street types and their abbreviations.
STREET_WORDS = (
    "street st road rd avenue ave lane drive boulevard blvd rue calle avenida".split()
)

# German street name suffixes and Spanish street name prefixes. The house number follows the name.
STREET_SUFFIXES = "straße strasse str weg platz gasse allee".split()
STREET_PREFIXES = "calle avenida plaza paseo".split()

# Month names.
MONTHS = """
    january february march april may june july august september october november december
    januar februar märz april mai juni juli august september oktober november dezember
    janvier février mars avril mai juin juillet août septembre octobre novembre décembre
    enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre
""".split()

# Context words indicating that a number identifies an object rather than a person.
NON_PII_CUES = """
    version release build isbn issn doi ean sku order invoice serial tracking part model section chapter example
    bestellung rechnung kapitel commande facture chapitre versión pedido factura capítulo
""".split()

# Context words for each PII type.
MAIL_CUES = "email mail contact write kontakt courriel correo".split()
HOST_CUES = "ip address host client login visitor adresse dirección".split()
CARD_CUES = (
    "card visa mastercard amex credit debit karte kreditkarte carte tarjeta".split()
)
PHONE_CUES = "phone telephone tel call mobile cell fax telefon handy téléphone portable teléfono móvil".split()
ACCOUNT_CUES = "account iban passport customer member konto reisepass compte passeport cuenta pasaporte".split()
SSN_CUES = "ssn social security taxpayer".split()
BIRTH_CUES = "born birth birthday birthdate dob geboren geburtsdatum née naissance nacido nacida nacimiento".split()
ADDRESS_CUES = "address live lives living home resides ship wohnt adresse habite vive domicilio".split()
