SELECT issued, ea_area, code, name, type FROM flood_warnings
