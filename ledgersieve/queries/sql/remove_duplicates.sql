SELECT min(row_id) AS row_id, source_file, companycode, account, profitcenter, businessarea, tradingpartner,
       costcenter, ledger, accountdescription, fiscalyear, period, ccy1, ccy1amt, ccy2, ccy2amt, ccy3, ccy3amt,
       count(*) AS copies
FROM ledger_rows
GROUP BY ALL
