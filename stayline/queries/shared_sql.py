"""DuckDB SQL helpers shared by the ``_sql`` modules."""

from collections.abc import Iterable


def day(expr: str) -> str:
    """Return SQL that parses a yyyyMMdd integer as a date, yielding null if it is invalid."""
    parsed = f"try_strptime({expr}::VARCHAR, '%Y%m%d')::DATE"
    return f"CASE WHEN {expr} BETWEEN 10000000 AND 99999999 THEN {parsed} END"


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def log_or_zero(expr: str) -> str:
    return (
        f"CASE WHEN isnan({expr}::DOUBLE) THEN NULL WHEN {expr} = 0 OR {expr} = 'inf'::DOUBLE THEN 0 "
        f"WHEN {expr} > 0 THEN ln({expr}) END"
    )


def standardised(expr: str, window: str = "") -> str:
    """Return SQL for the z-score of ``expr`` over a window."""
    return (
        f"CASE WHEN min({expr}) OVER ({window}) = max({expr}) OVER ({window}) THEN {expr} - {expr} "
        f"ELSE ({expr} - avg({expr}) OVER ({window})) / stddev_pop({expr}) OVER ({window}) END"
    )


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def unpivot_columns(table: str, columns: Iterable[str], keep: str = "") -> str:
    """Return SQL that unpivots columns to ``column_name``, ``place`` (1-based) and ``value`` (null if not finite)."""
    return union(
        f"SELECT {keep + ', ' if keep else ''}'{name}' AS column_name, {position} AS place, {finite(name)} AS value "
        f"FROM {table}"
        for position, name in enumerate(columns, start=1)
    )


def correlations(table: str, columns: Iterable[str], join_key: str) -> str:
    """Return SQL for the absolute correlation of each column pair, using rows where both values are finite."""
    pair_filter = "FILTER (WHERE a.value IS NOT NULL AND b.value IS NOT NULL)"
    return f"""
        WITH cell AS ({unpivot_columns(table, columns, join_key)})
        SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) {pair_filter} AS pair_count,
            CASE WHEN min(a.value) {pair_filter} < max(a.value) {pair_filter} AND min(b.value) {pair_filter} < max(b.value) {pair_filter}
                THEN abs(corr(a.value, b.value)) END AS abs_corr
        FROM cell a JOIN cell b ON a.{join_key} = b.{join_key} AND a.place < b.place GROUP BY 1, 2"""
