-- uses: described_lines
SELECT code AS procedure_code, procedure_description, count(*) AS claim_count,
       count(DISTINCT upper(rtrim(patient_number))) AS unique_patients,
       count(DISTINCT upper(rtrim(location_name))) AS unique_facilities,
       min(service_date) AS earliest_service_date, max(service_date) AS latest_service_date,
       code_category, is_current::INT AS currently_included
FROM described_lines
-- The report labels of the code families; each starts with its family's letter.
JOIN (VALUES ('A-Codes (Medical/Surgical Supplies)'), ('B-Codes (Enteral/Parenteral)'), ('E-Codes (DME Equipment)'),
             ('K-Codes (Temporary Codes)'), ('L-Codes (Prosthetics/Orthotics)')) AS families (code_category)
  ON left(code_category, 1) = left(code, 1)
WHERE claim_id IS NOT NULL AND service_date > DATE '2024-08-19' AND (is_current OR is_excluded)
GROUP BY ALL
