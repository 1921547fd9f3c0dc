"""DuckDB reference queries for the moment feature jobs."""

from tastelab.plans.inputs_sql import (
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    LABELLED,
    MOMENTS,
    feature_values,
)
from tastelab.sources.schemas import MOMENT_FEATURES

DESCRIBE_MOMENT_FEATURES = f"""
SELECT feature, count(value) AS n_values, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM {FEATURE_NAMES} LEFT JOIN {feature_values(MOMENTS)} USING (feature) GROUP BY 1
"""

FEATURE_PROFILE_BY_GENRE = f"""
SELECT top_genre, feature, count(value) AS n_values, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value
FROM {LABELLED} UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_COLUMNS})) GROUP BY 1, 2
"""

ASSEMBLE_FEATURE_VECTORS = f"""
SELECT track_id, CAST([sd1, sd5, a1, a2, a5] AS DOUBLE[]) AS features FROM {MOMENTS}
WHERE list_count([sd1, sd5, a1, a2, a5]) = 5
"""


def _build_correlation_sql(expr_template: str) -> str:
    select_list = ", ".join(
        f"{expr_template.format(name)} AS {name}" for name in MOMENT_FEATURES
    )
    cells = ", ".join(
        f"""{{feature_a: '{a}', feature_b: '{b}', n_rows: count(*),
             r: CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END}}"""
        for a in MOMENT_FEATURES
        for b in MOMENT_FEATURES
    )
    return f"""
    SELECT unnest([{cells}], recursive := true)
    FROM (SELECT {select_list} FROM {MOMENTS} WHERE list_count([{FEATURE_COLUMNS}]) = 10)"""


MOMENT_CORRELATION_PEARSON = _build_correlation_sql("{0}")
MOMENT_CORRELATION_SPEARMAN = _build_correlation_sql(
    "rank() OVER (ORDER BY {0}) + (count(*) OVER (PARTITION BY {0}) - 1) / 2"
)
