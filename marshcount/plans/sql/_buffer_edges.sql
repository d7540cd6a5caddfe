SELECT objectid, feature_order, x1, y1, COALESCE(x2, fx) AS x2, COALESCE(y2, fy) AS y2 FROM (
SELECT objectid, feature_order, x1, y1, x2, y2, fx, fy FROM (
  SELECT objectid, feature_order, ri, vi, nv, closed,
    lon AS x1, lat AS y1,
    lead(lon) OVER w AS x2, lead(lat) OVER w AS y2,
    first(lon) OVER w AS fx, first(lat) OVER w AS fy
  FROM (
    SELECT objectid, feature_order, ri, vi, nv, closed,
      lon0 + degrees(atan2(sinh(etap), cos(xip))) AS lon,
      degrees(chi + 0.003356551469125213 * sin(2 * chi) + 6.571873083960133e-06 * sin(4 * chi) + 1.76465640047585e-08 * sin(6 * chi) + 5.4004820816935436e-11 * sin(8 * chi)) AS lat
    FROM (
      SELECT *, asin(sin(xip) / cosh(etap)) AS chi FROM (
        SELECT *,
          xi - (0.0008377321640600574 * sin(2 * xi) * cosh(2 * eta) + 5.905869567933988e-08 * sin(4 * xi) * cosh(4 * eta) + 1.6734888803548486e-10 * sin(6 * xi) * cosh(6 * eta) + 2.1677377630220362e-13 * sin(8 * xi) * cosh(8 * eta)) AS xip,
          eta - (0.0008377321640600574 * cos(2 * xi) * sinh(2 * eta) + 5.905869567933988e-08 * cos(4 * xi) * sinh(4 * eta) + 1.6734888803548486e-10 * cos(6 * xi) * sinh(6 * eta) + 2.1677377630220362e-13 * cos(8 * xi) * sinh(8 * eta)) AS etap
        FROM (
          SELECT *, ((y - fn) / k0 + m0) / 6367449.145823415 AS xi, (x - fe) / (k0 * 6367449.145823415) AS eta FROM (
            SELECT *, 6367449.145823415 * (atan((tan(radians(lat0)) * sqrt(1 + sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0))))) * sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0)))))) - sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0))))) * sqrt(1 + tan(radians(lat0)) * tan(radians(lat0))))) + 0.0008377318206303529 * sin(2 * atan((tan(radians(lat0)) * sqrt(1 + sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0))))) * sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0)))))) - sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0))))) * sqrt(1 + tan(radians(lat0)) * tan(radians(lat0)))))) + 7.608527714248998e-07 * sin(4 * atan((tan(radians(lat0)) * sqrt(1 + sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0))))) * sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0)))))) - sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0))))) * sqrt(1 + tan(radians(lat0)) * tan(radians(lat0)))))) + 1.1976380015605232e-09 * sin(6 * atan((tan(radians(lat0)) * sqrt(1 + sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0))))) * sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0)))))) - sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0))))) * sqrt(1 + tan(radians(lat0)) * tan(radians(lat0)))))) + 2.4433761945220637e-12 * sin(8 * atan((tan(radians(lat0)) * sqrt(1 + sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0))))) * sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0)))))) - sinh(0.08181919084262149 * atanh(0.08181919084262149 * tan(radians(lat0)) / sqrt(1 + tan(radians(lat0)) * tan(radians(lat0))))) * sqrt(1 + tan(radians(lat0)) * tan(radians(lat0))))))) AS m0 FROM (
              SELECT objectid, feature_order, ri, vi, nv, closed, x, y,
                TRY_CAST(regexp_extract(crs, 'PARAMETER\["Central_Meridian",([-+0-9.eE]+)\]', 1) AS DOUBLE) AS lon0, TRY_CAST(regexp_extract(crs, 'PARAMETER\["Scale_Factor",([-+0-9.eE]+)\]', 1) AS DOUBLE) AS k0,
                TRY_CAST(regexp_extract(crs, 'PARAMETER\["False_Easting",([-+0-9.eE]+)\]', 1) AS DOUBLE) AS fe, TRY_CAST(regexp_extract(crs, 'PARAMETER\["False_Northing",([-+0-9.eE]+)\]', 1) AS DOUBLE) AS fn,
                TRY_CAST(regexp_extract(crs, 'PARAMETER\["Latitude_Of_Origin",([-+0-9.eE]+)\]', 1) AS DOUBLE) AS lat0
              FROM (
                SELECT objectid, feature_order, crs, ri, vi, len(ring) AS nv,
                  (ring[1].x = ring[len(ring)].x AND ring[1].y = ring[len(ring)].y) AS closed,
                  ring[vi].x AS x, ring[vi].y AS y
                FROM (
                  SELECT objectid, feature_order, crs, ri, ring, generate_subscripts(ring, 1) AS vi
                  FROM (SELECT objectid, feature_order, crs, generate_subscripts(rings, 1) AS ri, unnest(rings) AS ring
                        FROM wetland_buffers WHERE rings IS NOT NULL)
                  WHERE len(ring) > 1
                )
              )
            )
          )
        )
      )
    )
  )
  WINDOW w AS (PARTITION BY objectid, feature_order, ri ORDER BY vi ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) WHERE x2 IS NOT NULL OR NOT closed
)
