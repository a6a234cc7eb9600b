-- The ten fuels that have a column.
SELECT unnest(['nuclear', 'geothermal', 'biomass', 'coal', 'solar', 'wind', 'hydro', 'gas', 'oil', 'unknown']) AS fuel
