SELECT DISTINCT ptype FROM clean
