SELECT channel, channel_label, count(*) AS deals, count(*) FILTER (status = 'won') AS won_deals,
    count(*) FILTER (status = 'lost') AS lost_deals, won_deals / nullif(won_deals + lost_deals, 0) AS win_rate,
    coalesce(sum(amount) FILTER (status = 'won'), 0)::DOUBLE AS won_value
FROM valued_deals
GROUP BY channel, channel_label
