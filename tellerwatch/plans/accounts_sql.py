"""DuckDB SQL reference implementations of the account queries."""

from tellerwatch.plans.shared_sql import KNOWN_ACCOUNTS, LATEST_CHANGES, UUID, name_uuid

_CHANGES = "changes AS (SELECT DISTINCT ON (account_id, seq) * FROM account_changes)"
_ROW = "struct_pack(customer_id, balance, status, updated_at)"

ACCOUNT_SEED = f"""
WITH pool AS (
    SELECT {name_uuid("'account-' || i")} AS account_id, {name_uuid("'customer-' || i")} AS customer_id,
        ((1000 + 137 * i) * 0.01)::DECIMAL(14, 2) AS balance, 'ACTIVE' AS status
    FROM (SELECT row_number() OVER () - 1 AS i FROM bank_accounts)
)
SELECT account_id, customer_id, balance, status, false AS inserted FROM bank_accounts
UNION ALL
SELECT *, true FROM pool WHERE account_id NOT IN {KNOWN_ACCOUNTS}
"""

ACCOUNT_CHANGE_CAPTURE = f"""
WITH old_rows AS (SELECT account_id, {_ROW} AS b FROM bank_accounts),
extracted AS (SELECT DISTINCT account_id, {_ROW} AS a FROM account_extract WHERE account_id IS NOT NULL),
conflicts AS (SELECT account_id FROM extracted GROUP BY account_id HAVING count(*) > 1),
feed AS (
    SELECT account_id, CASE WHEN b IS NULL THEN 'c' WHEN a IS NULL THEN 'd' ELSE 'u' END AS op, b, a
    FROM old_rows FULL JOIN extracted USING (account_id)
    WHERE a IS DISTINCT FROM b AND account_id NOT IN (SELECT account_id FROM conflicts)
    UNION ALL
    SELECT account_id, 'r', NULL, b FROM old_rows
)
SELECT account_id, op,
    b.customer_id AS before_customer_id, b.balance AS before_balance, b.status AS before_status,
    b.updated_at AS before_updated_at,
    a.customer_id AS after_customer_id, a.balance AS after_balance, a.status AS after_status,
    a.updated_at AS after_updated_at
FROM feed
"""

ACCOUNT_MERGE_STREAM = f"""
WITH {LATEST_CHANGES}
SELECT account_id, after_row.*, seq AS last_seq FROM latest_changes WHERE is_live
UNION ALL
SELECT *, NULL FROM bank_accounts WHERE account_id NOT IN (SELECT account_id FROM account_changes)
"""

ACCOUNT_CONSTRAINT_VIOLATIONS = f"""
WITH counted AS (SELECT *, count(account_id) OVER (PARTITION BY account_id) AS same_id FROM account_extract),
checked AS (
    SELECT account_id, unnest([
        ('account_id', 'NOT_NULL', account_id IS NULL),
        ('customer_id', 'NOT_NULL', customer_id IS NULL),
        ('balance', 'NOT_NULL', balance IS NULL),
        ('status', 'NOT_NULL', status IS NULL),
        ('updated_at', 'NOT_NULL', updated_at IS NULL),
        ('account_id', 'UUID', NOT regexp_full_match(account_id, '{UUID}')),
        ('customer_id', 'UUID', NOT regexp_full_match(customer_id, '{UUID}')),
        ('balance', 'NEGATIVE', balance < 0),
        ('status', 'ENUM', status NOT IN ('ACTIVE', 'FROZEN', 'CLOSED')),
        ('status', 'LENGTH', length(status) > 16),
        ('account_id', 'PRIMARY_KEY', same_id > 1)
    ]) AS result
    FROM counted
)
SELECT account_id, result[1] AS column_name, result[2] AS violation, count(*) AS bad_rows
FROM checked WHERE result[3] GROUP BY ALL
"""

ACCOUNT_FEED_COMPACTION = f"""
WITH {LATEST_CHANGES},
counts AS (SELECT account_id, count(DISTINCT seq) - 1 AS superseded FROM account_changes GROUP BY account_id)
SELECT account_id, seq, op, after_row.*, superseded FROM latest_changes JOIN counts USING (account_id) WHERE is_live
"""

ACCOUNT_HISTORY = f"""
WITH {_CHANGES}
SELECT account_id, seq, after_row.customer_id, after_row.balance, after_row.status, changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to, lead(seq) OVER in_order IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY account_id ORDER BY seq)
QUALIFY op <> 'd' AND after_row IS NOT NULL
"""

ACCOUNT_FEED_AUDIT = f"""
WITH {_CHANGES}, linked AS (
    SELECT account_id, seq, op, before_row, lag(seq) OVER in_order AS previous_seq,
        if(previous_seq IS NULL, opening, lag(CASE WHEN op <> 'd' THEN after_row END) OVER in_order) AS earlier
    FROM changes LEFT JOIN (SELECT account_id, {_ROW} AS opening FROM bank_accounts) USING (account_id)
    WINDOW in_order AS (PARTITION BY account_id ORDER BY seq)
)
SELECT account_id, seq, op,
    CASE
        WHEN op = 'c' AND earlier IS NOT NULL THEN 'CREATE_OF_EXISTING'
        WHEN op IN ('u', 'd') AND earlier IS NULL THEN 'CHANGE_OF_MISSING'
        WHEN op IN ('u', 'd') AND before_row IS NOT NULL AND before_row IS DISTINCT FROM earlier THEN 'BEFORE_MISMATCH'
    END AS finding,
    previous_seq
FROM linked WHERE finding IS NOT NULL
"""
