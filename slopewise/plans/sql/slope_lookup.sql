SELECT * FROM {slope_features} WHERE height_difference = 5
