$recon_summary_total
