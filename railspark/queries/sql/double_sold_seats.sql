with sales as (
    select * from seat_reservation
    where status = 'PURCHASED' and start_stop_number < end_stop_number
)
select a.reservation_id as first_reservation_id, b.reservation_id as second_reservation_id, seat_id,
    greatest(a.start_stop_number, b.start_stop_number) as overlap_start,
    least(a.end_stop_number, b.end_stop_number) as overlap_end
from sales a join sales b using (seat_id)
where a.reservation_id < b.reservation_id and overlap_start < overlap_end
