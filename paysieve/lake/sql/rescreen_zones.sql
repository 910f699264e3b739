-- uses: rule_flags, labelled_rows
SELECT
    batch_id,
    row_seq,
    flags.transaction_id,
    flags.amount,
    suspicion_reason AS old_reason,
    CASE
        WHEN user_frequency > 10 THEN 'Patrón anómalo (alta frecuencia de usuario)'
        WHEN flags.is_international AND flags.amount > 2000 THEN 'Internacional de alto valor'
        WHEN security_decline THEN 'Declinada por violación de seguridad'
        WHEN many_attempts THEN 'Múltiples intentos fallidos'
        WHEN flags.amount > 2000 THEN 'Monto inusualmente alto'
    END AS new_reason
FROM rule_flags AS flags
JOIN labelled_rows USING (batch_id, row_seq)
WHERE old_reason IS DISTINCT FROM new_reason
