SELECT userid, count(city) AS city_count, count(country) AS country_count, count(continent) AS continent_count FROM trip_orders GROUP BY userid
