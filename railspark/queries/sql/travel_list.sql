select travel_id, travel_train, travel_departure, travel_duration from travel
