-- Macro-sector and sector of every two-digit chapter.
chapter_classes AS (
    SELECT chapter,
        CASE WHEN chapter IN ('84', '85', '86', '87', '88', '89', '90') THEN 'High-Tech & Machinery'
             WHEN chapter IN ('52', '54', '55', '60', '61', '62', '63', '64') THEN 'Textiles & Apparel'
             WHEN chapter IN ('01', '02', '03', '04', '07', '08', '09', '10', '11', '12', '15', '16',
                              '17', '19', '20', '21', '22', '23', '24') THEN 'Agriculture & Food'
             WHEN chapter IN ('72', '73', '74', '75', '76') THEN 'Metals & Minerals'
             WHEN chapter IN ('28', '29', '30', '31', '32', '33', '34', '38') THEN 'Chemicals & Pharma'
             WHEN chapter IN ('39', '40') THEN 'Plastics & Rubber'
             WHEN chapter = '27' THEN 'Energy & Fuels'
             ELSE 'Other Industries' END AS macro_sector,
        CASE chapter
            WHEN '01' THEN 'Live Animals' WHEN '02' THEN 'Meat' WHEN '03' THEN 'Fish & Seafood'
            WHEN '04' THEN 'Dairy Products' WHEN '07' THEN 'Vegetables' WHEN '08' THEN 'Fruits & Nuts'
            WHEN '10' THEN 'Cereals' WHEN '11' THEN 'Milling Products' WHEN '12' THEN 'Oil Seeds'
            WHEN '17' THEN 'Sugar' WHEN '20' THEN 'Vegetable Preparations' WHEN '22' THEN 'Beverages'
            WHEN '25' THEN 'Salt, Sulphur, Cement' WHEN '26' THEN 'Ores, Slag & Ash'
            WHEN '27' THEN 'Mineral Fuels & Oils' WHEN '28' THEN 'Inorganic Chemicals'
            WHEN '29' THEN 'Organic Chemicals' WHEN '30' THEN 'Pharmaceuticals'
            WHEN '31' THEN 'Fertilizers (Phosphates)' WHEN '38' THEN 'Chemical Products'
            WHEN '39' THEN 'Plastics' WHEN '40' THEN 'Rubber' WHEN '52' THEN 'Cotton'
            WHEN '54' THEN 'Man-made Filaments' WHEN '55' THEN 'Man-made Staple Fibers'
            WHEN '60' THEN 'Knitted Fabrics' WHEN '61' THEN 'Knitted Apparel' WHEN '62' THEN 'Woven Apparel'
            WHEN '63' THEN 'Textile Articles' WHEN '64' THEN 'Footwear' WHEN '72' THEN 'Iron & Steel'
            WHEN '73' THEN 'Iron/Steel Articles' WHEN '74' THEN 'Copper' WHEN '75' THEN 'Nickel'
            WHEN '76' THEN 'Aluminum' WHEN '84' THEN 'Machinery & Equipment'
            WHEN '85' THEN 'Electronics & Electrical' WHEN '86' THEN 'Railway Equipment'
            WHEN '87' THEN 'Vehicles & Auto Parts' WHEN '88' THEN 'Aircraft & Spacecraft'
            WHEN '90' THEN 'Precision Instruments'
            ELSE 'Other Products' END AS sector
    FROM (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS chapter FROM range(100))
)
