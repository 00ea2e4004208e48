SELECT * FROM fact_deals
