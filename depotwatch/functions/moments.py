"""Mean, standard deviation, regression slope and outlier detection computed from exact integer sums."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_DECIMAL = "decimal(38,0)"
# Upper bound on the relative error of the floating-point estimate. Cases within it fall back to decimal arithmetic.
_FLOAT_TOLERANCE = 1e-12


def to_wide_decimal(value: Column) -> Column:
    """Cast ``value`` to a decimal wide enough to sum squared 32-bit readings without overflow."""
    return value.cast(WIDE_DECIMAL)


def square(reading: Column) -> Column:
    return to_wide_decimal(reading.cast("long") * reading)


def exact_slope(y: Column, x: Column) -> Column:
    """Aggregate integers into a least-squares slope. Unlike ``regr_slope``, it loses no precision at large offsets."""
    count, x, y = to_wide_decimal(F.count("*")), to_wide_decimal(x), to_wide_decimal(y)
    numerator, denominator = (
        count * F.sum(x * value) - F.sum(x) * F.sum(value) for value in (y, x)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


@dataclass(frozen=True)
class Moments:
    """Count, sum and sum of squares of a non-empty set of readings. ``total`` and ``squares`` must be exact."""

    count: Column
    total: Column
    squares: Column

    def mean(self) -> Column:
        return self.total.cast("double") / self.count

    def deviation(self) -> Column:
        """Return the population standard deviation, which is exactly 0 if all readings are equal."""
        _, total, sum_squares = self._centred()
        offset = total.cast("double") / self.count
        return F.sqrt(
            F.greatest(
                sum_squares.cast("double") / self.count - offset * offset, F.lit(0.0)
            )
        )

    def is_outlier(self, reading: Column, sigmas: int) -> Column:
        """Test exactly whether ``reading`` is strictly more than ``sigmas`` standard deviations from the mean.

        Evaluates ``(n x - S)² > sigmas² (n Q - S²)`` in doubles, using decimals for borderline cases.
        """
        count, total, sum_squares = (
            stat.cast("double") for stat in (self.count, self.total, self.squares)
        )
        scaled = count * reading
        excess = (scaled - total) * (scaled - total) - sigmas**2 * (
            count * sum_squares - total * total
        )
        error_bound = _FLOAT_TOLERANCE * (
            scaled * scaled + (1 + sigmas**2) * count * sum_squares
        )
        # A lambda excludes the rare fallback from codegen, whose output would be too large for the JVM to compile.
        exact_result = F.exists(
            F.array(reading), lambda value: self._is_outlier_exactly(value, sigmas)
        )
        return F.when(F.abs(excess) > error_bound, excess > 0).otherwise(exact_result)

    def _centred(self) -> tuple[Column, Column, Column]:
        """Return an integer within 1 of the mean, and the sum and sum of squares of the deviations from it."""
        count = to_wide_decimal(self.count)
        total = to_wide_decimal(self.total)
        centre = F.call_function("div", total, count)
        remainder = total % count
        return (
            centre,
            remainder,
            to_wide_decimal(self.squares) - centre * (total + remainder),
        )

    def _is_outlier_exactly(self, reading: Column, sigmas: int) -> Column:
        """Evaluate ``n * leading_term + (1 + sigmas²) S² > 0`` on centred values, where ``|S| < n``.

        Clamping ``leading_term`` to the range that can affect the result keeps every product within 38 digits.
        """
        count = to_wide_decimal(self.count)
        weight = 1 + sigmas**2
        centre, total, sum_squares = self._centred()
        offset = to_wide_decimal(reading - centre)
        leading_term = offset * (count * offset - 2 * total) - sigmas**2 * sum_squares
        return (
            count * F.least(F.greatest(leading_term, -weight * count), F.lit(1))
            + weight * total * total
            > 0
        )
