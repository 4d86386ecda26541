"""What the exact analytics return with their default arguments, stated in DuckDB SQL. The tests compare the two."""


def _connected_components_ctes(mentions: str) -> str:
    """Common table expressions that end in ``labels``: each node beside the smallest that shared tokens lead to."""
    return f"""
    WITH RECURSIVE mentions(node, token) AS ({mentions}),
    spokes AS (SELECT DISTINCT node, min(node) OVER (PARTITION BY token) AS hub FROM mentions),
    links(a, b) AS MATERIALIZED (SELECT node, hub FROM spokes UNION SELECT hub, node FROM spokes),
    reached(node, label) AS (
        SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
        UNION SELECT b, label FROM reached JOIN links ON a = node WHERE label < b),
    labels AS (SELECT node, min(label) AS label FROM reached GROUP BY node)"""


_CUSTOMER_TOKENS = " UNION ALL ".join(
    f"""SELECT customer_id, '{name} ' || lower(trim({name}, ' ')) FROM raw_customers
        WHERE customer_id IS NOT NULL AND trim({name}, ' ') <> ''"""
    for name in ("id_hash", "phone", "email")
)
CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
{_connected_components_ctes(f"FROM ({_CUSTOMER_TOKENS})")}
SELECT customer_id, coalesce(label, customer_id) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
LEFT JOIN labels ON node = customer_id
"""

_PAYMENT_TOKENS = """
SELECT [txn_id, source_system], (account_id, txn_time, amount) FROM raw_transactions
WHERE COLUMNS(['txn_id', 'source_system', 'account_id', 'txn_time', 'amount']) IS NOT NULL
"""
DUPLICATE_CHAINS_SQL = f"""
{_connected_components_ctes(_PAYMENT_TOKENS)}
SELECT node[1] AS txn_id, node[2] AS source_system, label[1] AS chain_txn_id, label[2] AS chain_source,
       count(*) OVER (PARTITION BY label) AS chain_size
FROM labels QUALIFY chain_size > 1
"""

_TRIM_CTES = ", ".join(
    f"""trim{number} AS (
        FROM trim{number - 1} WINDOW kind AS (PARTITION BY txn_type)
        QUALIFY abs(x - favg(x) OVER kind) <= 3 * stddev_pop(x) OVER kind + 1e-12)"""
    for number in range(1, 11)
)
AMOUNT_LIMITS_BY_TYPE_SQL = f"""
WITH trim0 AS (
    SELECT txn_type, ln(amount) AS x, count(*) OVER (PARTITION BY txn_type) AS txn_cnt
    FROM fact_transactions WHERE amount > 0
), {_TRIM_CTES}
SELECT txn_type, txn_cnt, count(*) AS kept_cnt, exp(avg(x) - 3 * stddev_pop(x)) AS lower_limit,
       exp(avg(x) + 3 * stddev_pop(x)) AS upper_limit
FROM trim10 GROUP BY txn_type, txn_cnt
"""
