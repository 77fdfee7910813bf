fuels AS (
  SELECT * FROM (VALUES ('wind', 1), ('solar', 2), ('hydro', 3), ('biomass', 4), ('nuclear', 5),
                        ('imports', 6), ('other', 7), ('gas', 8), ('coal', 9), ('storage', 10)) t(fuel_key, fuel_id)
)
