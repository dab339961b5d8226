SELECT anomaly_flag, COUNT(*) AS records FROM gold WHERE anomaly_flag IS NOT NULL
GROUP BY anomaly_flag ORDER BY records DESC, anomaly_flag ASC
