SELECT
    icao24, callsign, origin_country, latitude, longitude, velocity, baro_altitude, geo_altitude,
    on_ground, snapshot_time, manufacturername, model, typecode, built, owner, engines
FROM gold
