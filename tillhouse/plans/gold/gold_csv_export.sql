-- The wide gold table with empty text as null.
SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) AS "\0" FROM gold_transactions
