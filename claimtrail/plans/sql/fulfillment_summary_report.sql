-- uses: fulfillment_details_report
SELECT facility_state, facility_name, provider_name, patient_name, patient_number,
       bool_or(order_number IS NOT NULL)::INT AS dme_ordered, bool_or(cpt_product IS NOT NULL)::INT AS dme_filled
FROM fulfillment_details_report
GROUP BY ALL
