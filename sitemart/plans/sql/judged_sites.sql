-- Every site row, cleaned, and whether it is kept.
SELECT * REPLACE (
         if(isnan(latitude), NULL, latitude) AS latitude,
         if(isnan(longitude), NULL, longitude) AS longitude,
         if(isnan(site_area_hectares), NULL, site_area_hectares) AS site_area_hectares),
       src_order = max(src_order) OVER (PARTITION BY site_id) AS kept
FROM sites
