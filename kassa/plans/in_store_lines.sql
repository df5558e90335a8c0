-- Lines that are neither online nor non-fiscal.
SELECT * FROM txn_lines WHERE NOT online AND transaction_type <> 'Non-Fiscal'
