-- uses: described_lines
SELECT transaction_id, claim_id, patient_key, service_date, code AS procedure_code, reference_id, dme_category
FROM described_lines
JOIN code_reference ON upper(rtrim(hcpcs_code)) = code
WHERE claim_id IS NOT NULL AND include_in_analysis
  AND service_date BETWEEN effective_date AND coalesce(expiration_date, service_date)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY effective_date DESC, reference_id DESC) = 1
