-- Each store's city: the first of Москва, Санкт-Петербург, Казань found in its address, else Неизвестно.
SELECT store_id, store_address,
       CASE WHEN strpos(store_address, 'Москва') > 0 THEN 'Москва'
            WHEN strpos(store_address, 'Санкт-Петербург') > 0 THEN 'Санкт-Петербург'
            WHEN strpos(store_address, 'Казань') > 0 THEN 'Казань'
            ELSE 'Неизвестно' END AS city
FROM wh_stores
