-- uses: rule_flags
SELECT
    * EXCLUDE (
        user_frequency, high_amount, many_attempts, security_decline, international_high_value,
        user_velocity
    ),
    CASE
        WHEN user_velocity THEN 'Patrón anómalo (alta frecuencia de usuario)'
        WHEN international_high_value THEN 'Internacional de alto valor'
        WHEN security_decline THEN 'Declinada por violación de seguridad'
        WHEN many_attempts THEN 'Múltiples intentos fallidos'
        WHEN high_amount THEN 'Monto inusualmente alto'
    END AS suspicion_reason
FROM rule_flags
