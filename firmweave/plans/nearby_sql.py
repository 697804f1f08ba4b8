"""Brute-force DuckDB reference query for the neighbours of each company address."""

NEIGHBOURS = """
    WITH places AS (
        SELECT location_id, uen, latitude::DOUBLE AS north, longitude::DOUBLE AS east
        FROM company_locations SEMI JOIN companies USING (uen)
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
    pairs AS (
        SELECT a.location_id, b.location_id AS other_id, b.uen AS other_uen,
            2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(a.north - b.north) / 2), 2)
                + cos(radians(a.north)) * cos(radians(b.north)) * pow(sin(radians(a.east - b.east) / 2), 2)
            ))) AS metres
        FROM places a JOIN places b ON a.uen <> b.uen WHERE round(metres, 3) <= 500)
    SELECT location_id, uen, count(other_id) AS nearby_locations, count(DISTINCT other_uen) AS nearby_companies,
        first(other_id ORDER BY round(metres, 3), other_id) AS nearest_location_id,
        first(other_uen ORDER BY round(metres, 3), other_id) AS nearest_uen,
        first(metres ORDER BY round(metres, 3), other_id) AS nearest_distance_m
    FROM places LEFT JOIN pairs USING (location_id) GROUP BY location_id, uen"""
