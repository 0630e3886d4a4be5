-- The valid rows with their printed date, remark and action.
SELECT *, coalesce(strftime(item_date, '%d-%m-%Y'), '') AS date_text,
    CASE
        WHEN matching_status = 'MATCHED' THEN
            'SAP Posting done - SAP' || if(feed = 'ledger', ' ', '')
            || ', ALP and CAPILLARY Settlement File Matched correctly'
        WHEN reference = '' THEN 'REFERENCE number is missing'
        WHEN matching_status <> 'UNMATCHED' THEN ''
        WHEN lacking = '' THEN 'SAP, ALP and CAPILLARY Amount Mismatched'
        ELSE 'REFERENCE missing in ' || lacking
    END AS three_way_remarks,
    CASE
        WHEN matching_status = 'MATCHED' THEN 'No Action Required'
        WHEN reference = '' THEN
            CASE feed WHEN 'ledger' THEN 'SAP' WHEN 'loyalty' THEN 'ALP' ELSE 'CAPILLARY' END
            || ' need to check'
        WHEN matching_status <> 'UNMATCHED' THEN ''
        WHEN lacking = '' THEN 'SAP, ALP and CAPILLARY need to check'
        ELSE lacking || ' need to check'
    END AS action
FROM (
    SELECT *, concat_ws(' & ',
        if(bool_or(feed = 'loyalty') OVER batch, NULL, 'ALP_TRANSACTION_DETAILS'),
        if(bool_or(feed = 'partner') OVER batch, NULL, 'CAPILLARY_TRANSACTION_REPORT'),
        if(bool_or(feed = 'ledger') OVER batch, NULL, 'SAP')) AS lacking
    FROM ($valid_rows)
    WINDOW batch AS (PARTITION BY statement_date, reference)
)
