"""SQL text shared by the reference queries that state what a report returns.

The reference queries run on DuckDB over the raw tables registered as views
under their own names. These snippets spell out the canonical views and the
half-up roundings with exact integer arithmetic, so that the SQL states the
rule rather than a floating-point approximation of it.
"""

ORDERS = """orders AS (
    SELECT * FROM purchases
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_id) = 1
)"""

SESSIONS = r"""sessions AS (
    SELECT * FROM web_sessions
    QUALIFY row_number() OVER (
        PARTITION BY session_id
        ORDER BY CAST(regexp_extract(source_file, 'sessions_(\d+)\.json$', 1) AS BIGINT) DESC
    ) = 1
)"""

HITS = """hits AS (
    SELECT * FROM page_hits
    QUALIFY row_number() OVER (PARTITION BY hit_id ORDER BY hit_id) = 1
)"""

LINES = """lines AS (
    SELECT transaction_id, user_id, "timestamp", position,
           line.product_id AS product_id, line.quantity AS quantity,
           line.unit_price AS unit_price, line.subtotal AS subtotal
    FROM (
        SELECT transaction_id, user_id, "timestamp",
               generate_subscripts(items, 1) AS position, unnest(items) AS line
        FROM orders
    )
)"""


def avg_cents(total: str, count: str) -> str:
    """``total / count`` rounded half up to cents, as DECIMAL(18,2); null for 0 rows."""
    return (
        f"CASE WHEN ({count}) > 0 THEN CAST(((2 * CAST(({total}) * 100 AS HUGEINT) + ({count}))"
        f" // (2 * ({count}))) * 0.01 AS DECIMAL(18,2)) END"
    )


def pct_counts(num: str, den: str, places: int) -> str:
    """``num / den * 100`` for non-negative counts, half up to ``places`` decimals."""
    scale = 10**places
    return (
        f"CASE WHEN ({den}) <> 0 THEN ((2 * CAST({num} AS HUGEINT) * {100 * scale} + ({den}))"
        f" // (2 * ({den}))) / {scale}.0 END"
    )


def ratio_counts(num: str, den: str, places: int) -> str:
    """``num / den`` for non-negative counts, half up to ``places`` decimals."""
    scale = 10**places
    return (
        f"CASE WHEN ({den}) <> 0 THEN ((2 * CAST({num} AS HUGEINT) * {scale} + ({den}))"
        f" // (2 * ({den}))) / {scale}.0 END"
    )


def pct_money(num: str, den: str, places: int) -> str:
    """``num / den * 100`` for non-negative money, half up to ``places`` decimals."""
    a = f"CAST(({num}) * 100 AS HUGEINT)"
    b = f"CAST(({den}) * 100 AS HUGEINT)"
    return pct_counts(a, b, places)
