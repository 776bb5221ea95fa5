-- The exported list holds every catalogue app under its last name.
-- uses: catalog_dedup
FROM catalog_dedup
