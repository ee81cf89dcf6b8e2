"""Small helpers that spell exact decimal arithmetic in DuckDB SQL.

The reference SQL beside each query states its result independently of
Spark.  DuckDB averages decimals as doubles, so these fragments compute
money averages from integer cents instead, which keeps them exact.
"""


def money_avg(col: str, scale: int = 6) -> str:
    """Average of a decimal(10,2) column rounded half away from zero."""
    cents = f"sum(CAST({col} * 100 AS HUGEINT))"
    n = f"NULLIF(count({col}), 0)"
    # cents * 10^8 / n keeps 10 decimals (truncated), enough to round exactly.
    return (
        f"CAST(round(CAST(({cents} * 100000000) // {n} AS DECIMAL(38,0)) "
        f"* CAST(0.0000000001 AS DECIMAL(11,10)), {scale}) AS DECIMAL(14,{scale}))"
    )


def money_sum(col: str) -> str:
    return f"CAST(sum({col}) AS DECIMAL(20,2))"
