SELECT userid,
  count(city) FILTER (WHERE orderType = 1) AS premium_city,
  count(country) FILTER (WHERE orderType = 1) AS premium_country,
  count(continent) FILTER (WHERE orderType = 1) AS premium_continent,
  count(city) FILTER (WHERE orderType = 1) / NULLIF(count(city), 0) AS premium_city_ratio,
  count(country) FILTER (WHERE orderType = 1) / NULLIF(count(country), 0) AS premium_country_ratio,
  count(continent) FILTER (WHERE orderType = 1) / NULLIF(count(continent), 0) AS premium_continent_ratio
FROM trip_orders GROUP BY userid
