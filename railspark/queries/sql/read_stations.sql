with features as (
    select unnest(json_extract(if(json_valid(body), body, '{}'), '$.features[*]')) as feature
    from station_file
)
select distinct feature ->> '$.properties.name' as station_name
from features
where json_type(feature, '$.properties.name') = 'VARCHAR' and station_name <> ''
