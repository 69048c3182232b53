-- The five right-closed bands of the error.
SELECT band_low::DOUBLE AS band_low, band_high::DOUBLE AS band_high, band
FROM (VALUES (-5.0, -0.2, '(-5.0, -0.2]'),
             (-0.2, -0.05, '(-0.2, -0.05]'),
             (-0.05, 0.05, '(-0.05, 0.05]'),
             (0.05, 0.2, '(0.05, 0.2]'),
             (0.2, 4.0, '(0.2, 4.0]')) AS bands(band_low, band_high, band)
