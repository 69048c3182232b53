-- The parcels that are single homes.
-- uses: described_roll
SELECT *
FROM described_roll
WHERE propertylandusedesc IN (
    'Single Family Residential', 'Mobile Home', 'Townhouse', 'Cluster Home', 'Condominium',
    'Cooperative', 'Row House', 'Bungalow', 'Manufactured, Modular, Prefabricated Homes',
    'Inferred Single Family Residential')
