SELECT source_table, rejection_reason, count(*) AS row_count FROM ${split_quarantine} GROUP BY ALL
