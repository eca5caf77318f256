"""Numeric feature scaling and categorical encoding."""

from collections.abc import Sequence

from slopewise.functions.vectors import number


def scaled(value: str, maximum: float | None) -> str:
    """Divide ``value`` by its signed maximum. Nulls are preserved, and a maximum of 0 gives 0."""
    if not maximum:
        return f"if({value} IS NULL, NULL, 0D)"
    return f"({value}) / {number(maximum)}"


def ordinal_encode(label: str, levels: Sequence[str], damping: float = 1.0) -> str:
    """Encode a label as its 1-based index in ``levels``, divided by the number of levels.

    Unknown and null labels get the index ``-len(levels)``, which keeps them far from every known
    level. The result is divided by ``damping`` to weight categorical features below numeric ones.
    """
    cases = " ".join(
        f"WHEN '{level}' THEN {code}" for code, level in enumerate(levels, 1)
    )
    return f"CASE {label} {cases} ELSE {-len(levels)} END / {number(len(levels) * damping)}"
