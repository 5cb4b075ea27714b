-- uses: recommendations
SELECT * EXCLUDE (weighting) FROM recommendations WHERE weighting = 'day'
