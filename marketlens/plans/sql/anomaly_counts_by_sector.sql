SELECT sector, anomaly_flag, COUNT(*) AS records FROM gold GROUP BY sector, anomaly_flag
