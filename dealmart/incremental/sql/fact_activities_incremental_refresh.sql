SELECT * FROM fact_activities
