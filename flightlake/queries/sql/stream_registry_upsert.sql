SELECT * FROM updated_aircraft
