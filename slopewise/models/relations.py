"""Assemble a DataFrame's numeric and array columns into a single feature vector."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from slopewise.functions.vectors import is_finite


@dataclass(frozen=True)
class Features:
    """Ordered feature ``columns``, each mapped to its array length, or ``None`` for scalars."""

    columns: dict[str, int | None]

    @classmethod
    def of(
        cls, df: DataFrame, column_names: Sequence[str], width: int | None = None
    ) -> "Features":
        """Infer features from the given columns. Arrays use ``width`` or their most common length."""
        if not column_names:
            raise ValueError("the relation has no feature column")
        array_columns = [name for name in column_names if _is_array_column(df, name)]
        lengths = {
            name: width or _most_common_length(df, name) for name in array_columns
        }
        return cls({name: lengths.get(name) for name in column_names})

    @property
    def width(self) -> int:
        """The length of the assembled feature vector."""
        return sum(1 if length is None else length for length in self.columns.values())

    @property
    def vector(self) -> str:
        """SQL for the feature vector; null for null or non-finite values or wrong array lengths."""
        lengths_by_expr = {}
        for name, length in self.columns.items():
            array_expr = (
                _quote_identifier(name)
                if length
                else f"array({_quote_identifier(name)})"
            )
            lengths_by_expr[f"cast({array_expr} AS array<double>)"] = length
        is_valid = " AND ".join(
            is_finite(expr, length or 1) for expr, length in lengths_by_expr.items()
        )
        return f"if({is_valid}, concat({', '.join(lengths_by_expr)}), NULL)"

    def require(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if a column is missing, mistyped or has only wrong-length arrays."""
        for name, length in self.columns.items():
            if _is_array_column(df, name) != bool(length):
                expected_type = "list" if length else "number"
                raise ValueError(f"{name} does not fit: it must be a {expected_type}")
            if length:
                lengths_df = _get_array_lengths(df, name)
                if (
                    lengths_df.filter(f"length = {length}").isEmpty()
                    and not lengths_df.isEmpty()
                ):
                    raise ValueError(
                        f"{name} does not fit: its lists must have {length} numbers"
                    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _is_array_column(df: DataFrame, name: str) -> bool:
    if name not in df.columns:
        raise ValueError(f"the relation does not fit: it has no column {name}")
    dtype = df.schema[name].dataType
    if not isinstance(
        dtype.elementType if isinstance(dtype, ArrayType) else dtype, NumericType
    ):
        raise ValueError(
            f"{name} does not fit: it is {dtype.simpleString()}, and not numeric"
        )
    return isinstance(dtype, ArrayType)


def _get_array_lengths(df: DataFrame, name: str) -> DataFrame:
    return df.selectExpr(f"size({_quote_identifier(name)}) AS length").filter(
        "length > 0"
    )


def _most_common_length(df: DataFrame, name: str) -> int:
    length_counts_df = _get_array_lengths(df, name).groupBy("length").count()
    most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
    return most_common.length if most_common else 1
