-- The six features of a home that the error is held against.
SELECT *
FROM (VALUES ('yearbuilt', 1), ('calculatedfinishedsquarefeet', 2), ('bedroomcnt', 3),
             ('bathroomcnt', 4), ('latitude', 5), ('longitude', 6)) AS features(feature, feature_no)
