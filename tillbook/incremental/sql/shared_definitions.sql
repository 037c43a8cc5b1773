-- The term that the statements of this folder share: the ledger after the last load.
WITH ledger_now AS (
    FROM ledger_then WHERE as_of = (SELECT max(as_of) FROM moment)
)
