SELECT * REPLACE (
    alp_amount::DOUBLE AS alp_amount, capillary_amount::DOUBLE AS capillary_amount,
    sap_amount::DOUBLE AS sap_amount, alp_vs_capillary_diff::DOUBLE AS alp_vs_capillary_diff,
    alp_vs_sap_diff::DOUBLE AS alp_vs_sap_diff)
FROM ($exact_total_summary)
