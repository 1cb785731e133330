SELECT DISTINCT ptype FROM clean WHERE lower(trim(city, ' ')) = 'casablanca'
