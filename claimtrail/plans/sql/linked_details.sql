-- The fulfillment details report with its link key.
-- uses: patient_order_rollup, patient_claim_rollup
SELECT o.*, NULL::DATE AS service_from, NULL::DATE AS service_to, NULL::VARCHAR AS coverage_type,
       (SELECT max(c.procedure_code) FROM patient_claim_rollup c
        WHERE upper(c.location_state) || '_' || c.patient_number = o.link_key) AS cpt_product,
       NULL::VARCHAR AS cpt_product_description
FROM patient_order_rollup o
