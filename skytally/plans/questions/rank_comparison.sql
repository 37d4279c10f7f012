SELECT country, city,
    later.position AS new_position, later.swing AS new_value,
    earlier.position::INT AS old_position, earlier.swing AS old_value
FROM $new_year_leaders AS later JOIN $old_year_ranking AS earlier USING (country, city)
