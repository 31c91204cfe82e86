with paid as (select * from ticket where ticket_status = 'PAID'),
quoted as (
    select t.*, b.travel_price - a.travel_price as quote, ticket_price - quote as gap
    from paid t
    left join travel_route a
        on a.travel_id = t.travel_id and a.travel_stop_number = start_stop_number
    left join travel_route b
        on b.travel_id = t.travel_id and b.travel_stop_number = end_stop_number
)
select travel_id, count(*) as paid_tickets, count(gap) as compared_tickets,
    coalesce(sum(ticket_price) filter (gap is not null), 0)::decimal(20, 2) as charged_total,
    coalesce(sum(quote) filter (gap is not null), 0)::decimal(20, 2) as quoted_total,
    count(*) filter (gap > 0) as overcharged, count(*) filter (gap < 0) as undercharged
from quoted
group by all
