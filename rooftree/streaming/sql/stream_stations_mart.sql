SELECT * FROM ${stations_mart}
