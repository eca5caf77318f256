"""Vector arithmetic on ``array<double>`` columns.

When one operand is a known constant, such as a model's centroid, the sum is unrolled so that it
can use code generation, whereas array lambdas are interpreted.
"""

from collections.abc import Iterable, Sequence

Vector = Sequence[float]

# Longer sums would exceed the size limit for a single compiled method.
MAX_UNROLLED_WIDTH = 32

_Z_ORDER_BITS = 10


def number(value: float) -> str:
    """Format ``value`` as a double literal without losing precision."""
    return f"{float(value)!r}D"


def vector_of(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def matrix_literal(rows: Sequence[Vector]) -> str:
    """Build an ``array<array<double>>`` literal from constant vectors."""
    nested = vector_of(vector_of(map(number, row)) for row in rows)
    return f"cast({nested} AS array<array<double>>)"


def element_columns(vector: str, names: Sequence[str]) -> list[str]:
    """Extract the leading elements of ``vector`` as named columns, null if out of bounds."""
    return [
        f"get({vector}, {position}) AS {name}" for position, name in enumerate(names)
    ]


def is_finite(vector: str, width: int) -> str:
    """Check whether ``vector`` has ``width`` elements, none of them null, NaN or infinite."""
    finite = "x IS NOT NULL AND abs(x) < double('Infinity')"
    return f"(size({vector}) = {width} AND forall({vector}, x -> {finite}))"


def is_nonzero(vector: str) -> str:
    """Check whether ``vector`` has a nonzero element, so that cosine similarity is defined."""
    return f"(array_max({vector}) > 0 OR array_min({vector}) < 0)"


def divide(vector: str, divisor: str) -> str:
    """Divide each element by a scalar."""
    return f"transform({vector}, x -> x / {divisor})"


def round_elements(vector: str, decimals: int) -> str:
    """Round each element to ``decimals`` places."""
    return f"transform({vector}, x -> round(x, {decimals}))"


def l2_distance(left: str, right: str) -> str:
    """Compute the Euclidean distance between two vector columns, null if their lengths differ."""
    return f"sqrt({squared_distance(left, right)})"


def squared_distance(left: str, right: str) -> str:
    """Compute the square of :func:`l2_distance`."""
    squares = f"zip_with({left}, {right}, (x, y) -> (x - y) * (x - y))"
    return f"aggregate({squares}, 0D, (total, x) -> total + x)"


def squared_distance_to(vector: str, point: Vector) -> str:
    """Compute the squared Euclidean distance to a constant point."""
    if len(point) > MAX_UNROLLED_WIDTH:
        return squared_distance(vector, vector_of(map(number, point)))
    terms = (f"pow({vector}[{i}] - {number(x)}, 2)" for i, x in enumerate(point))
    return f"({' + '.join(terms)})"


def squared_norm(vector: str, width: int) -> str:
    """Compute the sum of the squared elements."""
    if width > MAX_UNROLLED_WIDTH:
        return f"aggregate({vector}, 0D, (total, x) -> total + x * x)"
    return squared_distance_to(vector, [0] * width)


def affine(vector: str, weights: Vector, offset: float) -> str:
    """Compute the dot product of the leading elements and constant ``weights``, plus ``offset``."""
    terms = (f"{vector}[{i}] * {number(weight)}" for i, weight in enumerate(weights))
    return f"({' + '.join(terms)} + {number(offset)})"


def z_order(vector: str, extent: float, shifts: Vector) -> str:
    """Compute a locality-preserving Z-order key by interleaving the bits of up to six elements.

    Each axis wraps around at ``extent`` and is offset by the fraction of it given in ``shifts``.
    """
    cells = vector_of(
        f"floor(({vector}[{axis}] / {number(extent)} + {number(shift)}) * {2**_Z_ORDER_BITS})"
        for axis, shift in enumerate(shifts)
    )
    next_bits = f"aggregate({cells}, z, (bits, cell) -> 2 * bits + getbit(cell, bit))"
    return f"aggregate(sequence({_Z_ORDER_BITS - 1}, 0), 0L, (z, bit) -> {next_bits})"
