-- needs: usable_readings
SELECT * FROM usable_readings WHERE year(day) = year
