-- The zip prefixes whose median position is on the globe.
SELECT * FROM zip_medians WHERE abs(lat) <= 90 AND abs(lng) <= 180
