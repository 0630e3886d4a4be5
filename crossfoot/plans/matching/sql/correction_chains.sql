WITH RECURSIVE documents AS (SELECT DISTINCT doc_no FROM ledger_postings WHERE doc_no <> ''),
parents AS (
    SELECT doc_no, min(prior_doc_no) AS parent
    FROM ledger_postings
    WHERE doc_no <> '' AND prior_doc_no <> doc_no AND prior_doc_no IN (FROM documents)
    GROUP BY doc_no
),
descent(doc_no, root_doc_no, depth) AS (
    SELECT doc_no, doc_no, 0 FROM documents ANTI JOIN parents USING (doc_no)
    UNION ALL
    SELECT parents.doc_no, root_doc_no, depth + 1
    FROM descent JOIN parents ON parent = descent.doc_no
)
SELECT doc_no, root_doc_no, depth, doc_no NOT IN (SELECT parent FROM parents) AS is_final
FROM documents LEFT JOIN descent USING (doc_no)
