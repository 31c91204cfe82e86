select lower(from_name) as from_name, lower(to_name) as to_name,
    count(distinct request_id) as searches
from lookup_request
where request_kind = 'SEARCH' and trim(from_name, ' ') <> '' and trim(to_name, ' ') <> ''
group by all
order by 3 desc, 1, 2
limit 100
