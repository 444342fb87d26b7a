SELECT entity, rejection_reason, count(quarantine_id) AS occurrence_count, max(quarantined_at) AS most_recent
FROM audit_quarantine
GROUP BY ALL
