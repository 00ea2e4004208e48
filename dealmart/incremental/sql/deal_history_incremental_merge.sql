SELECT h.*, last_batch FROM dim_deal_history h JOIN deal_batches USING (deal_id)
