with sales as (
    select user_id, date_trunc('month', ticket_created_at)::date as month
    from ticket join passenger_profile using (profile_id)
    where ticket_status = 'PAID' and ticket_created_at is not null and user_id is not null
),
members as (select user_id, min(month) as cohort_month from sales group by all),
cohorts as (select cohort_month, count(*) as cohort_size from members group by all)
select cohort_month, date_diff('month', cohort_month, month)::int as months_later,
    count(distinct user_id) as active_accounts, cohort_size,
    count(distinct user_id) / cohort_size as retention
from sales
join members using (user_id)
join cohorts using (cohort_month)
group by cohort_month, months_later, cohort_size
