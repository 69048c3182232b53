-- Each sale's and customer's place in the draw with seed 123: the 64-bit xxHash of its key, as a
-- signed number. The large constants are xxHash's primes and the hash of the seed.
WITH ids(id) AS (
    SELECT row_key FROM predictions_2017 UNION SELECT customer_id FROM mall_customers
), constants AS (
    SELECT id,
           1::UHUGEINT << 64 AS modulus,
           15268261127381121465::UHUGEINT AS hashed_seed,
           11400714785074694791::UHUGEINT AS p1,
           14029467366897019727::UHUGEINT AS p2,
           1609587929392839161::UHUGEINT AS p3,
           9650029242287828579::UHUGEINT AS p4,
           2870177450012600261::UHUGEINT AS p5
    FROM ids
), absorbed AS (
    SELECT *,
           (id + modulus::HUGEINT)::UHUGEINT % modulus * p2 % modulus AS lane,
           xor((hashed_seed + p5 + 8) % modulus,
               ((lane << 31) | (lane >> 33)) % modulus * p1 % modulus) AS state
    FROM constants
), stirred AS (
    SELECT *, (((state << 27) | (state >> 37)) % modulus * p1 + p4) % modulus AS h1 FROM absorbed
), mixed AS (
    SELECT *, xor(h1, h1 >> 33) * p2 % modulus AS h2, xor(h2, h2 >> 29) * p3 % modulus AS h3
    FROM stirred
)
SELECT id, ((xor(h3, h3 >> 32) + modulus // 2) % modulus)::HUGEINT - (modulus // 2)::HUGEINT AS draw
FROM mixed
