select distinct request_id, from_name, to_name, travel_date, case
    when coalesce(trim(from_name, ' '), '') = '' then 'FROM_BLANK'
    when coalesce(trim(to_name, ' '), '') = '' then 'TO_BLANK'
    when lower(from_name) = lower(to_name) then 'SAME_STATION'
    when travel_date is null then 'DATE_NULL'
    when travel_date < requested_at::date then 'DATE_PAST'
end as reason
from lookup_request
where request_kind = 'SEARCH'
