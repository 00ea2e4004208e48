SELECT * FROM deal_outcomes JOIN deal_batches USING (deal_id)
