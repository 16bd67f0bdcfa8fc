"""SQL string builders for expressions that span dozens of columns.

A SQL string needs one JVM call; the same expression built from ``Column`` objects needs hundreds.
"""

from collections.abc import Iterable, Sequence


def name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Return a double literal with no loss of precision."""
    return f"DOUBLE('{float(value)!r}')"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def total(terms: Iterable[str]) -> str:
    """Return SQL for the sum of ``terms``, or 0 if there are none."""
    return f"({' + '.join(terms) or '0D'})"


def dot_product(terms: Sequence[str], weights: Sequence[float]) -> str:
    """Return SQL for the dot product of expressions and constant weights."""
    return total(
        f"{double(weight)} * {term}"
        for term, weight in zip(terms, weights, strict=True)
    )


def unpack(array_column: str, columns: Sequence[str]) -> list[str]:
    """Return select expressions that unpack an array into named columns."""
    return [
        f"{name(array_column)}[{index}] AS {name(column)}"
        for index, column in enumerate(columns)
    ]


def label_at(labels: Sequence[str], index_expr: str) -> str:
    """Return SQL for the label at a 0-based index."""
    return f"get({array(map(text, labels))}, {index_expr})"


def index_of(labels: Sequence[str], label_expr: str) -> str:
    """Return SQL for the 0-based index of a label, or -1 if it is not found."""
    return f"INT(array_position(CAST({array(map(text, labels))} AS ARRAY<STRING>), {label_expr})) - 1"
