select * from travel
where travel_train in (select travel_train from lookup_request where request_kind = 'TRAIN_TRAVELS')
