"""Jobs and reports for non-loan datasets: permits, rides, flights, passengers, titles, movies."""
