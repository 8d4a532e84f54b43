-- The squared-degree distance from each prefecture to each offer's nearest listing.
SELECT home.pref_name, a.test, a.offer_id,
       min((home.latitude - l.latitude) * (home.latitude - l.latitude)
           + (home.longitude - l.longitude) * (home.longitude - l.longitude)) AS distance
FROM locations home, ${all_listings} a JOIN locations l ON l.pref_name = a.pref_name
GROUP BY ALL
