WITH objects AS (
    SELECT *, if(json_type(parsed) = 'ARRAY' AND json_array_length(parsed) = 1, parsed -> 0, parsed) AS object
    FROM topic_messages
),
texts AS (
    SELECT
        metric, msg_partition, msg_offset,
        object ->> list_filter(json_keys(object), lambda name: lower(name) = 'gudang_id')[1] AS id_text,
        object ->> list_filter(json_keys(object), lambda name: lower(name) = value_field)[1] AS value_text,
        object ->> list_filter(json_keys(object), lambda name: lower(name) = 'timestamp')[1] AS time_text
    FROM objects
    WHERE json_type(object) = 'OBJECT'
),
guesses AS (
    SELECT
        *,
        '-?\d+(\.\d+)?([eE][+-]?\d+)?' AS number_form,
        if(regexp_full_match(value_text, number_form), try_cast(value_text AS DOUBLE), NULL) AS value_number,
        if(regexp_full_match(time_text, number_form), try_cast(time_text AS DOUBLE), NULL) AS time_number,
        CASE
            WHEN time_number >= -62135596800 AND time_number < 253402300800
                THEN make_timestamptz(trunc(time_number * 1e6)::BIGINT)
            WHEN time_number >= -62135596800000 AND time_number < 253402300800000
                THEN make_timestamptz(trunc(time_number)::BIGINT * 1000)
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(time_text AS TIMESTAMPTZ)
        END AS guessed_time
    FROM texts
),
salvaged AS (
    SELECT
        metric, msg_partition, msg_offset,
        coalesce(r.warehouse_id, id_text) AS warehouse_id,
        coalesce(r.reading, try_cast(round(value_number) AS INTEGER)) AS reading,
        coalesce(r.event_time, guessed_time) AS event_time,
        concat_ws(
            ', ',
            if(r.warehouse_id IS NULL, 'warehouse_id', NULL),
            if(r.reading IS NULL, 'reading', NULL),
            if(r.event_time IS NULL, 'event_time', NULL)
        ) AS repaired,
        r.reading IS NULL AND round(value_number) > threshold AS missed_alert
    FROM topic_readings r
    JOIN guesses USING (metric, msg_partition, msg_offset)
)
FROM salvaged
WHERE repaired <> '' AND warehouse_id IS NOT NULL AND reading IS NOT NULL AND event_time IS NOT NULL
